"""Approximate aggregates from fixed-size, mergeable sketches, for when exact ones are too costly."""
