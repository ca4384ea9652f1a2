"""Slow, pure-Python reference implementations of each query. They share no logic with the library."""

from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
