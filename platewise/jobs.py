"""Job registry: every public function in the job modules that takes ``(spark, data_dir, ...)``."""

import inspect
from collections.abc import Callable
from importlib.util import find_spec

from pyspark.sql import DataFrame

from platewise.models import (
    effects,
    forecast,
    inflection,
    language_model,
    menu_features,
    recommend,
    related_words,
)
from platewise.plans import (
    audience,
    estimates,
    gold,
    ingest,
    menu_calendar,
    menu_feedback,
    menu_offer,
    menu_text,
    quality,
    restaurant_trends,
    review_changes,
    vocabulary,
    word_report,
)
from platewise.streaming import (
    bursts,
    live_menus,
    live_stats,
    maintenance,
    review_tables,
)

_MODULES = (
    ingest,
    quality,
    review_tables,
    maintenance,
    gold,
    review_changes,
    restaurant_trends,
    audience,
    menu_calendar,
    menu_offer,
    menu_text,
    word_report,
    vocabulary,
    menu_feedback,
    estimates,
    live_stats,
    live_menus,
    bursts,
    effects,
    recommend,
    forecast,
    menu_features,
    inflection,
    related_words,
    *([language_model] if find_spec("spacy") else []),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
