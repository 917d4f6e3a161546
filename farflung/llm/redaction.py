"""Redaction of secrets and PII from training text."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farflung.llm.frames import apply_text_udf, sparse_lookup_join
from farflung.llm.pii import Tagger, tag_texts, replace_with_placeholders
from farflung.llm.pii_patterns import Span
from farflung.llm.secret_scan import scan_secrets
from farflung.plans.checkpoints import checkpointed


def redact_secrets(
    docs: DataFrame, spared: Sequence[str] = (), tagger: Tagger | None = None
) -> DataFrame:
    """Replace each ``scan_secrets`` finding in ``text`` with ``[SECRET]``, unless its verdict is in ``spared``.

    If a ``tagger`` is given, PII is also redacted, as in ``redact_pii``. This needs one Python worker per task,
    whereas running the two redactions in sequence needs two.

    ``source`` is treated as the owner and ``doc_id`` as the repository. Null text stays null, duplicate rows get
    identical results, other columns are unchanged, and empty input returns no rows. Only texts with a finding are
    rewritten.
    """
    digest = F.unhex(F.sha2("text", 256))
    keyed_by_digest = docs.select(
        digest.alias("doc_id"), "text", "source", docs["doc_id"].alias("repository")
    )
    to_redact = F.filter(
        "findings", lambda finding: ~finding["verdict"].isin(list(spared))
    )
    spans_df = scan_secrets(keyed_by_digest, repository="repository").select(
        "doc_id", to_redact["start"], to_redact["end"]
    )
    lookup_df = checkpointed(
        spans_df.toDF("digest", "starts", "ends")
        .filter("size(starts) > 0")
        .dropDuplicates(["digest"])
    )
    joined, lookup_col = sparse_lookup_join(docs, lookup_df, "left", digest=digest)
    input_text = (
        F.col("text")
        if tagger
        else F.when(F.col(lookup_col).isNotNull(), F.col("text"))
    )
    redacted = apply_text_udf(
        partial(_redact_batch, tagger),
        "string",
        input_text,
        f"{lookup_col}.starts",
        f"{lookup_col}.ends",
    )
    return joined.withColumn("text", F.coalesce(redacted, "text")).drop(lookup_col)


def _redact_batch(
    tagger: Tagger | None, texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StringArray:
    offsets = zip(starts.to_pylist(), ends.to_pylist())
    secret_spans = [
        [Span(*span, "secret") for span in zip(row_starts or (), row_ends or ())]
        for row_starts, row_ends in offsets
    ]
    return replace_with_placeholders(
        texts, secret_spans, *(tag_texts(tagger, texts) if tagger else ())
    )
