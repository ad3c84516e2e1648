"""Sinks: warehouse tables (append, replace, per-store routing) and partitioned exports."""
