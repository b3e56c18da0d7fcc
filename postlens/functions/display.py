"""Column expressions for formatting numbers and badges in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.columns import ColumnOrName, as_column
from postlens.functions.times import utc_minute_text

# Display symbols for sentiment labels and missing values.
SENTIMENT_MARKERS = {"negative": "🔴", "neutral": "⚪", "positive": "🟢"}
MISSING = "—"

LOW_CREDIBILITY_THRESHOLD = 0.5


def rounded_mean(expression: str, decimals: int) -> Column:
    """Return the mean of a SQL expression, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = 10**decimals
    return F.expr(
        f"rint(sum(double({expression})) * {scale} / count({expression})) / {scale}"
    )


def percent_text(share: ColumnOrName) -> Column:
    """Format a fraction as a whole percentage such as '12%', rounded half to even."""
    percent = F.rint(as_column(share).cast("double") * 100).cast("int")
    return F.coalesce(F.concat(percent.cast("string"), F.lit("%")), F.lit(MISSING))


def post_badges(
    created_at: ColumnOrName, sentiment: ColumnOrName, credibility: ColumnOrName
) -> dict[str, Column]:
    """Return the caption columns for an example post, keyed by column name."""
    markers = F.create_map(
        *[F.lit(text) for entry in SENTIMENT_MARKERS.items() for text in entry]
    )
    return {
        "time_text": utc_minute_text(created_at),
        "tone": F.coalesce(sentiment, F.lit(MISSING)),
        "marker": F.coalesce(F.try_element_at(markers, sentiment), F.lit("")),
        "credibility_text": percent_text(credibility),
        "warning": F.coalesce(
            as_column(credibility) < LOW_CREDIBILITY_THRESHOLD, F.lit(False)
        ),
    }
