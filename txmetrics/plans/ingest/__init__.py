"""Message publishing, parsing, validation and delivery monitoring."""
