"""DataFrame transformations that turn raw events into users, sessions and matches."""
