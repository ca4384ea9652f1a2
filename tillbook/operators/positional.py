"""Convert an array of raw values to named, typed columns."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    isnotnull,
    isnull,
    transform,
    when,
    zip_with,
)

from tillbook.functions.json_text import nested_literal
from tillbook.operators.rows import compute_once
from tillbook.schemas import parse_column_types

Converter = Callable[[Column], Column]


@dataclass(frozen=True)
class PositionalSchema:
    """A schema that maps array elements to the columns of ``ddl`` by position.

    Each type has a converter that returns null for unparseable values. For ``strict`` types, that is
    a conversion error if ``is_given`` is true for the raw value. Using one expression per type instead
    of per column keeps the query plan small regardless of table width.
    """

    ddl: str
    converters: Mapping[str, Converter]
    strict: Collection[str] = ()
    is_given: Converter = isnotnull

    def add_to(self, df: DataFrame, values: Column) -> DataFrame:
        """Add the typed columns and ``misfits``, the names of the columns with a conversion error."""
        projections = [
            f"as_{kind}[{index}] AS {field['name']}"
            for kind, fields in self._places.items()
            for index, field in enumerate(fields)
        ]
        converted = compute_once(df.withColumn("raw_values", values), **self._arrays)
        validated = compute_once(converted, misfits=self._misfits)
        return validated.selectExpr(
            f"* EXCEPT (raw_values, {', '.join(self._arrays)})", *projections
        )

    @cached_property
    def _places(self) -> dict[str, list[dict]]:
        """Each column's ``name`` and array position (``at``), grouped by type."""
        fields_by_type: dict[str, list[dict]] = {}
        for position, (name, kind) in enumerate(parse_column_types(self.ddl).items()):
            fields_by_type.setdefault(kind, []).append({"name": name, "at": position})
        return fields_by_type

    def _places_of(self, kind: str) -> Column:
        return nested_literal(
            self._places[kind], "array<struct<name: string, at: int>>"
        )

    @cached_property
    def _arrays(self) -> dict[str, Column]:
        def convert_fields(kind: str) -> Column:
            convert = self.converters[kind]
            return transform(
                self._places_of(kind), lambda field: convert(_raw_value(field))
            )

        return {f"as_{kind}": convert_fields(kind) for kind in self._places}

    @cached_property
    def _misfits(self) -> Column:
        def name_if_invalid(field: Column, value: Column) -> Column:
            return when(isnull(value) & self.is_given(_raw_value(field)), field["name"])

        strict_types = [kind for kind in self._places if kind in self.strict]
        invalid_names = [
            zip_with(self._places_of(kind), f"as_{kind}", name_if_invalid)
            for kind in strict_types
        ]
        return array_compact(
            concat(nested_literal([], "array<string>"), *invalid_names)
        )


def _raw_value(field: Column) -> Column:
    return get("raw_values", field["at"])
