"""Business reports computed from the Gold tables and the account history."""
