"""Models fitted to silver events: classifiers, segments, forecasts and recommendations."""
