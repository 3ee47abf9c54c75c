"""Column expressions: speeds, time, the sensor line format and report lines."""
