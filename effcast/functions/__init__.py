"""Column expressions used across the jobs (all JVM-side, codegen friendly)."""

from effcast.functions.exprs import (
    mean_of_present,
    ratio,
    snake_case,
)
