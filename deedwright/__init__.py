"""Load, clean, model and monitor a register of property sales on Apache Spark."""
