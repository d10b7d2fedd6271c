"""Generic, skew-tolerant DataFrame operators with no clickstream-specific logic."""
