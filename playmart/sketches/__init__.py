"""Approximate analytics with bounded error, computed from compact data sketches."""
