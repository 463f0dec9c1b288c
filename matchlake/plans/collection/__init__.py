"""Match discovery and API request accounting."""
