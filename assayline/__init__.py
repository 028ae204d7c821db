"""Bronze/Silver/Gold pipeline on Apache Spark for payment transactions from a JSON topic."""

__version__ = "0.1.0"
