"""DataFrame -> DataFrame operators over detections, sensors and metadata."""
