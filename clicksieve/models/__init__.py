"""Machine learning models for detecting bots that rule-based filters miss."""
