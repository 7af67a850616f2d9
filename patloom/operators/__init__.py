"""Generic relational operators with no patent-specific logic."""
