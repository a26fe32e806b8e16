"""Rules for the nested ticket columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _first_positive_of_struct(names: list[str]):
    def entry(e: Column) -> Column:
        key = F.coalesce(*[F.when(e.getField(n) > 0, F.lit(n)) for n in names])
        value = F.coalesce(*[F.when(e.getField(n) > 0, e.getField(n)) for n in names])
        return F.when(key.isNotNull(), F.create_map(key, value))

    return entry


def _first_positive_of_map(m: Column) -> Column:
    positive = F.map_filter(m, lambda k, v: v > 0)
    key = F.array_min(F.map_keys(positive))
    return F.when(key.isNotNull(), F.create_map(key, F.try_element_at(positive, key)))


def lines_to_maps(c: Column | str, data_type: DataType) -> Column:
    """Turn a list of sparse repository elements into one-entry maps.

    Each element keeps its first field with a value above 0 (schema order for
    structs, smallest key for maps); an element with none is dropped. A NULL
    or empty list gives NULL, a list whose elements all drop gives [].
    """
    c = F.col(c) if isinstance(c, str) else c
    if not isinstance(data_type, ArrayType):
        raise TypeError(f"lines_per_repo must be an array, got {data_type.simpleString()}")
    element = data_type.elementType
    if isinstance(element, StructType):
        entry = _first_positive_of_struct(element.names)
    elif isinstance(element, MapType):
        entry = _first_positive_of_map
    else:
        raise TypeError(
            f"lines_per_repo elements must be structs or maps, got {element.simpleString()}"
        )
    kept = F.filter(F.transform(c, entry), lambda m: m.isNotNull())
    return F.when(F.size(c) > 0, kept)


def entries_of(c: Column | str) -> Column:
    """Cleaned one-entry maps as an array of (repo, lines) structs, so that
    ``inline`` turns them into rows."""
    c = F.col(c) if isinstance(c, str) else c
    return F.flatten(
        F.transform(
            c,
            lambda m: F.transform(
                F.map_entries(m),
                lambda kv: F.struct(kv.getField("key").alias("repo"), kv.getField("value").alias("lines")),
            ),
        )
    )


def narrow_kpis(c: Column | str) -> Column:
    """KPIs with revenue as the nearest 32-bit float."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(
        c,
        lambda e: F.when(
            e.isNotNull(),
            F.struct(
                e.getField("initiative").alias("initiative"),
                e.getField("new_revenue").cast("float").alias("new_revenue"),
            ),
        ),
    )


def narrow_lines(c: Column | str) -> Column:
    """Line counts as 32-bit integers; values outside that range become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(
        c,
        lambda m: F.transform_values(
            m, lambda k, v: F.when(v.between(_INT_MIN, _INT_MAX), v.cast("int"))
        ),
    )
