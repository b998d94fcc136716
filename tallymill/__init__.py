"""Batch and streaming jobs for shop sales, price feeds, file drops and a movie warehouse."""

from tallymill.session import build_session

__all__ = ["build_session"]
