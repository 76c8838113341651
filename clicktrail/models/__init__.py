"""Statistical models that validate or extend last-click attribution."""
