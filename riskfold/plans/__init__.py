"""Composite plans: the exposure model, full runs, exports and incremental refreshes."""
