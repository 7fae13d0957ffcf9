"""Models trained on posts: country prediction, forecasting, daily activity patterns, topics and bot detection."""
