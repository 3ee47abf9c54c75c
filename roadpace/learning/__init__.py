"""Models trained on sensor data: forecasting, jam detection, clustering and fault scoring."""
