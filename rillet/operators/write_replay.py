"""The effect of ordered writes on a keyed table, by window functions alone.

A row after a write depends on the row before it in three ways, and each can
be carried over any number of writes at once:

* whether the key exists: the write before says so;
* most columns: the last write that set them, an insert setting all;
* ``updated_at``: after a write it is null, the supplied value or the commit
  time.  A write maps these three cases of the row before to those of the row
  after, and maps combine (:func:`_carry_cases`).

Writes are cut by key and range of ``seq``, so a key with very many writes is
spread over tasks.  One window pass describes every write of a part relative
to the unknown row before the part.  The last of each part go through a second
pass per key, which settles the rows between parts, and a join brings those
back to the writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import millis_to_second

KEY = "event_id"
VALUE_TYPES = {"origin_id": "string", "message": "string", "created_at": "timestamp"}
_CARRIED = (*VALUE_TYPES, "inserted_at")

# Where updated_at of a row comes from: it is null, was supplied, or is the commit time.
NULL, SUPPLIED, COMMITTED = 0, 1, 2


def _map(null: object, supplied: object, committed: object) -> str:
    return f"named_struct('c0', {null}, 'c1', {supplied}, 'c2', {committed})"


_SAME = _map(NULL, SUPPLIED, COMMITTED)


def _image(mapping: str, case: str) -> str:
    return f"(case {case} when {NULL} then {mapping}.c0 when {SUPPLIED} then {mapping}.c1 else {mapping}.c2 end)"


def _case_map(write: str, exists: str, before: str) -> str:
    """How ``write`` turns the case of the row before into the case of the row after; ``before`` is the write before."""
    supplied, committed = (
        f"if({write}.updated_at <=> {before}.{time}, {COMMITTED}, {SUPPLIED})" for time in ("updated_at", "written_at")
    )
    return f"""case
        when {write}.deletes or ({write}.sets_updated_at and {write}.updated_at is null) then {_map(NULL, NULL, NULL)}
        when not {exists} and {write}.sets_updated_at then {_map(SUPPLIED, SUPPLIED, SUPPLIED)}
        when not {exists} then {_map(COMMITTED, COMMITTED, COMMITTED)}
        when not {write}.sets_updated_at then {_map(NULL, COMMITTED, COMMITTED)}
        else {_map(SUPPLIED, supplied, committed)} end"""


def _updated_at(case: str, write: str) -> str:
    return f"case {case} when {SUPPLIED} then {write}.updated_at when {COMMITTED} then {write}.written_at end"


def _carry_cases(rows: DataFrame, by: str) -> DataFrame:
    """Adds ``cases``: all maps ``step`` of the window ``by`` up to this row, applied one after another.

    A map either settles whether the value is null or keeps that.  Given a
    value, it leads to one fixed case, keeps the case, or swaps supplied and
    committed.  So the case is the last fixed one, swapped as often as rows
    since then ask for it.  The suffix n stands for a null at the start, v for
    a value.
    """
    upto = f"({by} rows between unbounded preceding and current row)"
    starts = {"n": "true", "v": "false"}
    columns = rows.columns

    def fixed(s: str) -> str:
        return f"case when coalesce(was_null, {starts[s]}) then step.c0 when step.c1 = step.c2 then step.c1 end"

    def reached(start: int) -> str:
        s = "n" if start == NULL else "v"
        case, swaps = f"coalesce(fixed_{s}.at, {start})", f"swaps_{s} - coalesce(fixed_{s}.swaps, 0)"
        return f"if(({swaps}) % 2 = 1, {SUPPLIED + COMMITTED} - {case}, {case})"

    settles = f"if((step.c0 = {NULL}) = (step.c1 = {NULL}), step.c0 = {NULL}, null)"
    rows = rows.selectExpr("*", f"last({settles}, true) over {upto} as is_null")
    rows = rows.selectExpr("*", f"lag(is_null) over ({by}) as was_null")
    swap = f"step.c1 = {COMMITTED} and step.c2 = {SUPPLIED}"
    rows = rows.selectExpr(
        "*",
        *[f"count_if(not coalesce(was_null, {first}) and {swap}) over {upto} as swaps_{s}" for s, first in starts.items()],
        *[f"{fixed(s)} as case_{s}" for s in starts],
    )
    last = "last(if(case_{0} is null, null, named_struct('at', case_{0}, 'swaps', swaps_{0})), true) over {1} as fixed_{0}"
    rows = rows.selectExpr("*", *[last.format(s, upto) for s in starts])
    return rows.selectExpr(*columns, f"{_map(*map(reached, (NULL, SUPPLIED, COMMITTED)))} as cases")


def described_writes(writes: DataFrame, seq_span: int) -> DataFrame:
    """Committed writes, each with the row after it (``state``) and before it (``prior``) relative to the start of its part.

    In these rows a column is null if no write of the part has set it yet,
    else a struct holding its value.
    """
    by = f"partition by {KEY}, part order by seq"
    upto = f"({by} rows between unbounded preceding and current row)"
    rows = writes.where("committed").withColumn("created_at", millis_to_second(F.col("created_at")))
    named = "coalesce(array_contains(columns, '{}'), false)".format
    rows = rows.selectExpr(
        KEY, "cast(seq as bigint) as seq", f"cast(seq as bigint) div {int(seq_span)} as part",
        f"""named_struct('deletes', op = 'delete', 'sets_updated_at', {named('updated_at')},
            'updated_at', if({named('updated_at')}, updated_at, null), 'written_at', written_at) as write""",
        *[f"if({named(c)}, named_struct('value', {c}), null) as {c}" for c in VALUE_TYPES],
    )
    rows = rows.selectExpr(
        "*", f"lag(write) over ({by}) as before", f"first(write) over {upto} as opening", f"lead(seq) over ({by}) as later"
    )
    step = f"if(before is null, {_SAME}, {_case_map('write', '(not before.deletes)', 'before')}) as step"
    rows = rows.selectExpr("*", "coalesce(before.deletes and not write.deletes, false) as inserts", step)
    rows = _carry_cases(rows, by)
    # an insert sets every column, those it does not name to null
    cleared = "if(inserts and {0} is null, named_struct('value', cast(null as {1})), {0})"
    rows = rows.selectExpr(
        KEY, "part", "seq", "opening", "later", "write", "cases",
        *[f"last({cleared.format(c, t)}, true) over {upto} as {c}" for c, t in VALUE_TYPES.items()],
        f"last(if(inserts, named_struct('value', write.written_at), null), true) over {upto} as inserted_at",
    )
    rows = rows.selectExpr(KEY, "part", "seq", "opening", "later", f"struct(write, cases, {', '.join(_CARRIED)}) as state")
    return rows.selectExpr("*", f"lag(state) over ({by}) as prior")


def _stored_rows(table: DataFrame) -> DataFrame:
    """Rows of the table as a part of its own before all writes: an insert that supplies every column."""
    write = """named_struct('deletes', false, 'sets_updated_at', true, 'updated_at', updated_at,
        'written_at', cast(null as timestamp))"""
    held = ", ".join(f"'{c}', named_struct('value', {c})" for c in _CARRIED)
    return table.selectExpr(
        KEY, "cast(null as bigint) as part", f"{write} as opening", f"named_struct('write', {write}, 'cases', {_SAME}, {held}) as state"
    )


def settled_parts(table: DataFrame, described: DataFrame) -> DataFrame:
    """One row per key and part: the table row before and after it, and what its writes build on (``base``)."""
    by = f"partition by {KEY} order by part nulls first"
    upto = f"({by} rows between unbounded preceding and current row)"
    parts = _stored_rows(table).union(described.where("later is null").select(KEY, "part", "opening", "state"))
    parts = parts.selectExpr("*", f"lag(state.write) over ({by}) as before", f"lead(part) over ({by}) as later")
    parts = parts.selectExpr("*", "coalesce(not before.deletes, false) as present")
    parts = parts.selectExpr("*", "not present and not opening.deletes as inserts", f"{_case_map('opening', 'present', 'before')} as enter")
    step = _map(*[_image("state.cases", f"enter.c{case}") for case in (NULL, SUPPLIED, COMMITTED)])
    parts = _carry_cases(parts.selectExpr("*", f"{step} as step"), by)

    # a part whose first write inserts takes no column from the parts before it
    opened = {**{c: f"cast(null as {t})" for c, t in VALUE_TYPES.items()}, "inserted_at": "opening.written_at"}
    ended = "last(if(state.{0} is null and inserts, named_struct('value', {1}), state.{0}), true) over {2} as {0}"
    parts = parts.selectExpr("*", *[ended.format(c, value, upto) for c, value in opened.items()])
    values = ", ".join(f"'{c}', {c}.value" for c in _CARRIED)
    row = f"named_struct('{KEY}', {KEY}, {values}, 'updated_at', {_updated_at('cases.c0', 'state.write')})"
    parts = parts.selectExpr(
        KEY, "part", "later", "opening", "inserts", "enter", "cases.c0 as at", f"if(state.write.deletes, null, {row}) as after"
    )
    parts = parts.selectExpr("*", f"lag(after) over ({by}) as row_before", f"coalesce(lag(at) over ({by}), {NULL}) as at_before")
    base = ", ".join(f"'{c}', if(inserts, {value}, row_before.{c})" for c, value in opened.items())
    return parts.selectExpr(
        KEY, "part", "later", "after", "row_before", f"named_struct({base}, 'at', {_image('enter', 'at_before')}) as base"
    )


def rows_after(table: DataFrame, writes: DataFrame, seq_span: int) -> DataFrame:
    """The table after all committed writes, one row per live key."""
    parts = settled_parts(table, described_writes(writes, seq_span))
    return parts.where("later is null and after is not null").select("after.*")


def _row(state: str) -> str:
    """The table row that ``state`` describes, given ``base`` of its part; null after a delete."""
    values = ", ".join(f"'{c}', if({state}.{c} is null, base.{c}, {state}.{c}.value)" for c in _CARRIED)
    updated = _updated_at(_image(f"{state}.cases", "base.at"), f"{state}.write")
    return f"if({state}.write.deletes, null, named_struct('{KEY}', {KEY}, {values}, 'updated_at', {updated}))"


def change_events(table: DataFrame, writes: DataFrame, seq_span: int) -> DataFrame:
    """One event per committed write that changes the table, with the row before and after it."""
    described = described_writes(writes, seq_span)
    parts = settled_parts(table, described).where("part is not null").select(KEY, "part", "row_before", "base")
    events = described.join(parts, [KEY, "part"]).selectExpr(
        "seq", KEY, f"if(prior is null, row_before, {_row('prior')}) as before", f"{_row('state')} as after"
    )
    action = "case when before is null then 'insert' when after is null then 'delete' else 'update' end as action"
    return events.where("before is not null or after is not null").selectExpr("seq", KEY, action, "before", "after")
