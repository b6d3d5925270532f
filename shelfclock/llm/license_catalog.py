"""Catalog of known license texts, as rows of an SPDX ``license`` identifier and a ``text``."""

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, explode, lit, regexp_replace

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Aliases that notices use for each license, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPL-2.0", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPL-3.0", "GPLv3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    "LGPL-3.0-only": (
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ),
    "AGPL-3.0-only": (
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (),
    "CC-BY-NC-ND-4.0": (),
    "Unlicense": (),
}

# A one-line notice is one phrase from each group, followed by a license name.
NOTICE_PHRASES = (
    ("", "This work is", "This project is", "This file is", "This software is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "a", "the terms of the"),
)


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the full text of short licenses, with and without a title, and common one-line notices."""
    rows = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    rows += [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in LICENSE_NAMES
    ]
    for file in files(__package__).joinpath("license_texts").iterdir():
        spdx_id, body = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        name = LICENSE_NAMES[spdx_id][0]
        for title in ("", name, f"The {name}", f"The {name} ({spdx_id})"):
            rows += [
                (spdx_id, f"{title}\n{note}\n{body}")
                for note in ("", "All rights reserved.")
            ]

    notices = _table(
        spark,
        [(key, name) for key, names in LICENSE_NAMES.items() for name in (key, *names)],
    )
    for phrases in reversed(NOTICE_PHRASES):
        prefixed_texts = array(
            *(concat_ws(" ", lit(phrase), "text") for phrase in phrases)
        )
        notices = notices.select("license", explode(prefixed_texts).alias("text"))
    return _table(spark, rows).union(notices)


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read additional licenses from a folder of ``<identifier>.txt`` files, such as the SPDX list."""
    spdx_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(spdx_id.alias("license"), col("value").alias("text"))


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=["license", "text"]))
