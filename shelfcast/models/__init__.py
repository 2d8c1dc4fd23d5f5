"""Models fitted on sales data: outlier detectors, encoders and the demand model."""
