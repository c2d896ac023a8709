"""Statistical column expressions: distribution tails, test statistics,
rounding and labels.

Tail probabilities call Apache Commons Math (bundled with Spark) through the
built-in ``reflect`` expression, so p-values are computed on the executors
next to the statistic.  They are only ever applied to small aggregated rows
(one per group or test), never to sales rows.  Every helper returns null when
its inputs are null or the statistic is undefined, and never divides by zero
(the functions are safe with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.util import as_col

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

# Significance level used by all tests.
ALPHA = 0.05


def _d(c) -> Column:
    return as_col(c).cast("double")


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b); null when any argument is null or out of range."""
    x, a, b = _d(x), _d(a), _d(b)
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    return F.when(ok, _reflect(_BETA, "regularizedBeta", x, a, b))


def regularized_gamma_q(a, x) -> Column:
    """Upper regularised gamma Q(a, x); null when undefined."""
    a, x = _d(a), _d(x)
    ok = a.isNotNull() & x.isNotNull() & (a > 0) & (x >= 0)
    return F.when(ok, _reflect(_GAMMA, "regularizedGammaQ", a, x))


def f_upper_tail(f, df1, df2) -> Column:
    """P(F > f) for the F distribution with (df1, df2) degrees of freedom."""
    f, df1, df2 = _d(f), _d(df1), _d(df2)
    valid = (df1 > 0) & (df2 > 0) & (f >= 0)
    return F.when(valid, regularized_beta(df2 / (df2 + df1 * f), df2 / 2.0, df1 / 2.0))


def t_two_sided(t, dof) -> Column:
    """Two-sided Student t tail probability P(|T| > |t|) with ``dof`` degrees of freedom."""
    t, dof = _d(t), _d(dof)
    return F.when(dof > 0, regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5)))


def chi2_upper_tail(stat, dof) -> Column:
    """P(X > stat) for the chi-square distribution with ``dof`` degrees of freedom;
    1 for dof = 0."""
    stat, dof = _d(stat), _d(dof)
    return F.when(dof == 0, F.lit(1.0)).when(dof > 0, regularized_gamma_q(dof / 2.0, stat / 2.0))


def pooled_t(n1, mean1, m2_1, n2, mean2, m2_2) -> Column:
    """Pooled-variance two-sample t statistic from group moments.

    ``n`` is the count, ``mean`` the mean and ``m2`` the sum of squared
    deviations from the mean.  Null when fewer than two degrees of freedom
    remain, a group is empty or the pooled variance is 0.
    """
    n1, n2 = _d(n1), _d(n2)
    dof = n1 + n2 - 2
    s2 = F.try_divide(_d(m2_1) + _d(m2_2), dof)
    se = F.sqrt(s2 * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    ok = (n1 > 0) & (n2 > 0) & (dof > 0) & (s2 > 0)
    return F.when(ok, F.try_divide(_d(mean1) - _d(mean2), se))


def tie_key(c, digits: int = 13) -> Column:
    """Ordering key for money totals: the value rounded to ``digits``
    significant digits, and at most to a hundredth of a cent.

    Double sums depend on the order rows are added in, so two groups holding
    the very same rows (a store listed under two names) can differ in the
    last bits.  Ranking and picking on this key makes such totals tie, and
    the documented tie-break (usually the name) decides.  Values are kept
    unrounded in the output."""
    c = as_col(c).cast("double")
    places = F.least(F.lit(4), digits - 1 - F.floor(F.log10(F.abs(c))))
    scale = F.pow(F.lit(10.0), places)
    return F.when(c == 0, F.lit(0.0)).otherwise(F.rint(c * scale) / scale)


def exact_total(c) -> Column:
    """Money total in whole millionths, the same in whatever order rows are added.

    For ranks: groups holding the very same rows tie, and totals of any size
    that differ do not.  Whole and fractional parts are summed as whole numbers."""
    c = as_col(c).cast("double")
    whole = F.floor(c)
    millionths = F.rint((c - whole) * 1e6).cast("long")
    return F.sum(whole).cast("decimal(25,0)") * F.lit(1_000_000) + F.sum(millionths)


def significant(p, alpha: float = ALPHA) -> Column:
    """True when p < alpha; false for a null p."""
    return F.coalesce(as_col(p) < alpha, F.lit(False))


def significance_label(p, diff=None, alpha: float = ALPHA) -> Column:
    """'higher' / 'lower' by the sign of ``diff`` when significant, else
    'not significant'.  Without ``diff``, 'significant' or 'not significant'."""
    sig = significant(p, alpha)
    if diff is None:
        return F.when(sig, F.lit("significant")).otherwise(F.lit("not significant"))
    d = as_col(diff)
    return (
        F.when(sig & (d > 0), F.lit("higher"))
        .when(sig & (d < 0), F.lit("lower"))
        .otherwise(F.lit("not significant"))
    )


def round_measure(c, places: int = 2) -> Column:
    """Rounds half to even on the binary value, like ``numpy.round``:
    1.015 gives 1.01 and 2.675 gives 2.68 (their doubles lie below and above)."""
    scale = float(10**places)
    return F.rint(_d(c) * scale) / scale


def format_measure(c, kind: str = "currency", places: int = 2) -> Column:
    """Formats a measure for reports: 'currency' ($1,234.50), 'number'
    (1,234.50), 'percent' (12.34%) or 'date' (yyyy-MM-dd)."""
    c = as_col(c)
    if kind == "currency":
        return F.concat(F.lit("$"), F.format_number(c, places))
    if kind == "number":
        return F.format_number(c, places)
    if kind == "percent":
        return F.concat(F.format_number(c, places), F.lit("%"))
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    raise ValueError(f"unknown format kind: {kind}")


def clip_unit(c) -> Column:
    """Clamps a correlation-like value into [-1, 1] against rounding error."""
    return F.least(F.greatest(as_col(c), F.lit(-1.0)), F.lit(1.0))
