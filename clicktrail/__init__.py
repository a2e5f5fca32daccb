"""Session analytics and next-category prediction for shop click logs, on Spark."""

from clicktrail.contract import SHOP_CONTRACT, ColumnRule, Contract

__all__ = ["SHOP_CONTRACT", "ColumnRule", "Contract"]
__version__ = "0.2.0"
