"""Road-sensor speed analytics on PySpark: means, route speeds and traffic-jam alerts."""

__version__ = "0.1.0"
