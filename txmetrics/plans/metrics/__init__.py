"""Per-user sliding-window and lifetime metrics."""
