"""Patents as self-contained nested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patloom.plans.model import ExtractModel


def patent_documents(model: ExtractModel) -> DataFrame:
    """Return one row per patent with non-null ``inventors`` and ``companies`` arrays, each sorted by id.

    Each array is aggregated separately before being joined to the patent text, which avoids join fan-out.
    """
    array_sources = {
        "inventors": (
            model.hot_inventors.lookup(model.inventor_pairs, model.inventors),
            model.inventors.columns,
        ),
        "companies": (
            model.hot_companies.lookup(model.company_pairs, model.companies),
            model.companies.columns,
        ),
    }
    documents = model.patents.drop("year")
    for name, (df, fields) in array_sources.items():
        arrays = df.groupBy("patent_id").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
        )
        documents = documents.join(arrays, "patent_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return documents
