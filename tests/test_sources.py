"""Catalog registration of Parquet folders and identifier quoting."""

from __future__ import annotations

import collections
import uuid

import pytest
from seatwise.sources.tables import  quote_name


def test_quote_name_escapes_and_rejects_blanks():
    assert quote_name("mart", "inventory_yoy") == "`mart`.`inventory_yoy`"
    assert quote_name("a`b", "c") == "`a``b`.`c`"
    with pytest.raises(ValueError):
        quote_name("mart", " ")
