"""Literals too large to build with ``lit``, which makes one JVM call per element."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pilotlight.functions.times import EXACT_JSON_TIMES


def array_literal(items: list, schema: ArrayType | str) -> Column:
    """Build an array literal by serializing ``items`` to one JSON string parsed at plan time."""
    return F.from_json(F.lit(json.dumps(items)), schema, EXACT_JSON_TIMES)
