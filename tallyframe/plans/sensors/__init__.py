"""IoT sensor readings: history, latest values, outages, rolling means, quantiles and delays."""
