"""The raw, clean and model layers, and the jobs that build them."""
