"""Text analytics: word counts, part-of-speech tagging and proper noun extraction."""
