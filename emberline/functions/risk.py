"""Risk classification based on daily total fire radiative power (FRP)."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit

from emberline.functions.values import round_for_comparison
from emberline.schema import HIGH_RISK_FRP, MEDIUM_RISK_FRP, RISK_CLASSES


def risk_level(frp: Column | str) -> Column:
    """Bucket FRP into level 0 (below 100 MW), 1 (below 500 MW) or 2; null stays null."""
    rounded_frp = round_for_comparison(frp)
    return (rounded_frp >= MEDIUM_RISK_FRP).cast("int") + (
        rounded_frp >= HIGH_RISK_FRP
    ).cast("int")


def risk_level_to_class(level: Column | str) -> Column:
    """Map a risk level to its class label."""
    return get(lit(list(RISK_CLASSES)), level)


def risk_class(frp: Column | str) -> Column:
    """Map an FRP value to its risk class label."""
    return risk_level_to_class(risk_level(frp))
