"""Models trained on the feeds as alternatives to fixed rates and constants."""
