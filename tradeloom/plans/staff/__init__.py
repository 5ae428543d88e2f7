"""Reports on employees and system users: payroll, reporting lines and area access."""
