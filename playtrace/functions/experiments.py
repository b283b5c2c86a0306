"""Experiment labels carried by ``ab_<test>`` events.

Both labels are plain string arithmetic (``instr``/``substr``) so they stay
inside whole-stage code generation; no per-row regex is compiled, and an event
name holding regex metacharacters cannot fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_PREFIX = "ab_"


def experiment_name(event: Column) -> Column:
    """Text after the first ``ab_`` anywhere in the event name; NULL when there is none.

    The search is unanchored, so ``grab_x`` yields ``x``; an event of exactly
    ``ab_`` yields the empty string.
    """
    pos = F.instr(event, _PREFIX)
    start = pos + F.lit(len(_PREFIX))
    return F.when(pos > 0, event.substr(start, F.length(event) - start + F.lit(1)))


def experiment_group(params: Column, event: Column) -> Column:
    """The group assigned to the row's own experiment in its ``_params`` text.

    It is the text between the first occurrence of ``"<event>":"`` and the next
    double quote, or NULL when that key is absent, its value is unquoted or
    follows a space, or no closing quote follows.  The key may sit at any depth.
    """
    needle = F.concat(F.lit('"'), event, F.lit('":"'))
    pos = F.instr(params, needle)
    rest = params.substr(pos + F.length(needle), F.length(params))
    close = F.instr(rest, '"')
    return F.when((pos > 0) & (close > 0), rest.substr(F.lit(1), close - F.lit(1)))
