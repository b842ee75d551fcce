"""Generic DataFrame operators with no customer- or transaction-specific logic."""
