"""Fitted models. Each is created by a ``fit_*`` function and applied with ``transform``."""
