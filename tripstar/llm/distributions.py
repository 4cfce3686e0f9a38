"""Hash-seeded sampling from discrete distributions, implemented as SQL expressions.

Each sampler iterates over the values whose probability is non-negligible in double precision, using
the ratio of consecutive probabilities. It works in log space to avoid underflow for large counts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripstar.llm.rows import uniform


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``."""

    def step(state: Column, count: Column) -> Column:
        remaining_mass = state["missing"] - exp(state["log_p"])
        return _named_struct(
            log_p=state["log_p"] + log(mean / (count + 1)),
            missing=remaining_mass,
            count=when(remaining_mass > 0, count + 1).otherwise(state["count"]),
        )

    initial = _named_struct(
        log_p=-mean.cast("double"), missing=probability, count=_long_literal(0)
    )
    return aggregate(
        sequence(_long_literal(0), ceil(mean + _tail_bound(mean))), initial, step
    )["count"]


def multivariate_hypergeometric(
    category_sizes: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the count per category for ``n_draws`` draws without replacement.

    :param category_sizes: an array with the population size of each category.
    """

    def step(state: Column, size: Column) -> Column:
        def update_state(count: Column) -> Column:
            return _named_struct(
                counts=array_append(state["counts"], count),
                balls=state["balls"] - size,
                draws=state["draws"] - count,
            )

        category_seed = xxhash64(seed, F.size(state["counts"]))
        return _hypergeometric(
            size, state["balls"] - size, state["draws"], category_seed, update_state
        )

    initial = _named_struct(
        counts=array().cast("array<long>"),
        balls=array_sum(category_sizes),
        draws=n_draws,
    )
    return aggregate(category_sizes, initial, step)["counts"]


def array_sum(counts: Column) -> Column:
    """Sum an array of longs."""
    return aggregate(counts, _long_literal(0), lambda total, count: total + count)


def _hypergeometric(
    n_good: Column,
    n_bad: Column,
    n_draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample the number of successes from a hypergeometric distribution and pass it to ``finish``.

    Uses the Gumbel-max trick: the count with the highest log-probability plus Gumbel noise is an
    exact sample, and finding it needs no normalising constant.
    """
    mean = n_draws.cast("double") * n_good / greatest(n_good + n_bad, _long_literal(1))
    min_count = greatest(
        _long_literal(0), n_draws - n_bad, floor(mean - _tail_bound(mean))
    )
    max_count = least(n_draws, n_good, ceil(mean + _tail_bound(mean)))

    def step(state: Column, count: Column) -> Column:
        gumbel_score = state["log_p"] - log(-log(uniform(seed, count)))
        ratio = (
            (n_good - count)
            / (count + 1)
            * (n_draws - count)
            / (n_bad - n_draws + count + 1)
        )
        best = greatest(state["best"], _named_struct(score=gumbel_score, count=count))
        return _named_struct(log_p=state["log_p"] + log(ratio), best=best)

    initial = _named_struct(
        log_p=lit(0.0),
        best=_named_struct(score=lit(float("-inf")), count=_long_literal(0)),
    )
    counts = sequence(min_count, max_count)
    return aggregate(
        counts, initial, step, lambda state: finish(state["best"]["count"])
    )


def _tail_bound(mean: Column) -> Column:
    """Return a distance from the mean beyond which either distribution's mass is below 1e-16."""
    return 9 * sqrt(mean) + 16


def _named_struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
