"""The rating network, its distributed trainer, and baseline models for comparison."""
