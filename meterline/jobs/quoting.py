"""Train the quote models once, then quote new rides using only the saved models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.models.quotes import QuoteModel, fit_quotes
from meterline.operators.cleaning import DURATION_CLEANING
from meterline.sources.stored import save_table


def train_quote_models(raw_trips: DataFrame, model_folder: str) -> None:
    """Train fare and duration models on all clean trips and save them to a new directory."""
    fit_quotes(DURATION_CLEANING.clean(raw_trips)).save(model_folder)


def quote_rides(rides: DataFrame, model_folder: str, table: str) -> DataFrame:
    """Write each distinct ride, with ``quotable``, ``fare`` and ``minutes``, to a new table.

    A quote is null if the ride is not quotable or the model had no training
    data.
    """
    model = QuoteModel.load(model_folder)
    untrained_names = (
        name for name, regressor in model.models.items() if not regressor.train_rows
    )
    null_quotes = {name: F.lit(None).cast("double") for name in untrained_names}
    return save_table(model.transform(rides.distinct()).withColumns(null_quotes), table)
