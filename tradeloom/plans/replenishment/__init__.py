"""Pipeline stages that compute suggested replenishment orders for all distributors in one batch."""
