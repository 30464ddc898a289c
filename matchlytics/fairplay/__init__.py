"""Detection of suspected bots, cheaters and win-trading rings for moderator review."""
