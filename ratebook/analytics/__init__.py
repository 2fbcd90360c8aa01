"""Reports and models over the loaded price tables."""
