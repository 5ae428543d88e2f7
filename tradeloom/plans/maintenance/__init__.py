"""Table maintenance: exports, archiving, reloads, corrections, key generation and backups."""
