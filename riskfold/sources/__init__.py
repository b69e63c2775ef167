"""Typed sources and sinks: declared schemas, strict reads, manifests, writers."""
