"""Contact resolution and client addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import is_blank, utrim


def prefer_guest(guest: Column, account: Column) -> Column:
    """The guest's entry unless blank, else the account's; values as stored."""
    return F.when(is_blank(guest), account).otherwise(guest)


def first_forwarded(forwarded_for: Column) -> Column:
    """Text before the first comma of a forwarded-for list, outer white space removed."""
    return utrim(F.substring_index(forwarded_for, ",", 1))


def client_address(forwarded_for: Column, remote_address: Column) -> Column:
    """First forwarded-for entry, or the socket address when it is empty or missing."""
    first = first_forwarded(forwarded_for)
    return F.when(first.isNull() | (first == F.lit("")), remote_address).otherwise(first)
