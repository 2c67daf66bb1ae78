"""Summary statistics and event detection for rivers and lakes."""
