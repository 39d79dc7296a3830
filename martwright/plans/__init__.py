"""Lazy DataFrame transformations shared across jobs. None of them triggers an action or writes data."""
