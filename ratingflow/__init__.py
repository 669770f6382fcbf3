"""Review analytics and hybrid rating prediction on Spark."""

__version__ = "0.1.0"
