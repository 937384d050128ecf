"""Column-level building blocks: dates, epoch text, p-value functions."""
