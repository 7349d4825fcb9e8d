"""Configured loads: job lookup and checks, appends, date replacement and backfill."""
