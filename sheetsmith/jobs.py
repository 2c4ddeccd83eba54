"""Runnable jobs: each takes a session and a catalog folder and returns a DataFrame.

Report jobs return a lazy DataFrame. Build and import jobs write their output (documents,
typed tables, the content table, quarantined rejects) into a new folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetsmith.functions.xmltext import LIST_ITEM_TEXT
from sheetsmith.operators import downloads, families, fragments, measurements, quality, search_index
from sheetsmith.operators import images as img
from sheetsmith.operators import snippets as snip
from sheetsmith.operators import specs
from sheetsmith.plans import documents as docs
from sheetsmith.plans import content_import as imp
from sheetsmith.plans import delivery
from sheetsmith.session import Scratch, materialize, run_dir, written
from sheetsmith.sources.catalog import Catalog, scan_catalog
from sheetsmith.sources.content_files import (
    CONNECTOR_ROOT,
    import_manifest,
    ingest_files,
    open_files,
    qualified,
    stray_files,
    validate_files,
)
from sheetsmith.sources.sinks import (
    export_documents,
    read_documents,
    read_table_version,
    touched_buckets,
    write_table,
    write_table_version,
)

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- specifications


def standard_description(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One standard description per product (smallest non-NULL text)."""
    return specs.standard_description(scan_catalog(spark, catalog_dir).std_descriptions)


def decoded_main_specs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Main specification lines with vocabulary texts."""
    c = scan_catalog(spark, catalog_dir)
    return specs.decoded_main_specs(c.main_specs, c.main_vocab)


def main_specifications(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's ordered main specification items."""
    c = scan_catalog(spark, catalog_dir)
    return specs.main_specifications(specs.decoded_main_specs(c.main_specs, c.main_vocab))


def decoded_ext_specs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Extended specification lines with vocabulary texts."""
    c = scan_catalog(spark, catalog_dir)
    return specs.decoded_ext_specs(c.ext_specs, c.ext_vocab)


def extended_specifications(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's extended specification blocks, grouped by section text."""
    c = scan_catalog(spark, catalog_dir)
    return specs.extended_specifications(specs.decoded_ext_specs(c.ext_specs, c.ext_vocab))


def _specification_lines(catalog: Catalog) -> DataFrame:
    return specs.specification_lines(
        specs.decoded_main_specs(catalog.main_specs, catalog.main_vocab), specs.decoded_ext_specs(catalog.ext_specs, catalog.ext_vocab))


def specification_filters(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How many products have each specification name and value: the filters of a product search."""
    return specs.specification_filters(_specification_lines(scan_catalog(spark, catalog_dir)))


def measured_specifications(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Specification values that are measurements, as numbers in common units to filter and sort by."""
    return measurements.measured_specifications(_specification_lines(scan_catalog(spark, catalog_dir)))


# ---------------------------------------------------------------- images


def pivot_image_attributes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One wide row per rendition: integer width, height, weight and the image id."""
    c = scan_catalog(spark, catalog_dir)
    return img.pivot_image_attributes(c.content_meta, c.meta_values)


def image_attribute_rejects(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Image attribute values that cannot be read as integers."""
    c = scan_catalog(spark, catalog_dir)
    return img.image_attribute_rejects(c.content_meta, c.meta_values)


def _from_renditions(spark: SparkSession, catalog_dir: str, label: str,
                     make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write what ``make`` gives for the image renditions of the catalog's products."""
    return written(spark, label, lambda scratch: make(docs.image_renditions(scan_catalog(spark, catalog_dir), scratch)))


def product_image_renditions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Image renditions attached to products."""
    return _from_renditions(spark, catalog_dir, "renditions", lambda renditions: renditions)


def max_width_per_image(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Largest rendition width of each image of each product."""
    return _from_renditions(spark, catalog_dir, "image-widths", img.max_width_per_image)


def widest_renditions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Renditions at their image's largest width, ties included."""
    catalog = scan_catalog(spark, catalog_dir)
    # Stored, as both the largest widths and the rows at them are read from it.
    return written(spark, "widest-renditions", lambda scratch: img.widest_renditions(
        materialize(docs.image_renditions(catalog, scratch), scratch.path("renditions"))))


def image_thumbnails(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Widest renditions paired with their 200 and 75 pixel renditions."""
    return _from_renditions(spark, catalog_dir, "thumbnails", img.image_thumbnails)


def image_gallery(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's ordered image gallery."""
    return _from_renditions(spark, catalog_dir, "gallery", lambda r: img.image_gallery(img.image_thumbnails(r)))


def standard_image(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's standard image: the first gallery entry."""
    return img.standard_image(image_gallery(spark, catalog_dir))


def dropped_gallery_images(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Product images that never reach the gallery for want of a thumbnail."""
    return _from_renditions(spark, catalog_dir, "dropped-images", img.dropped_gallery_images)


def image_rendition_coverage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per product: images with and without renditions of each kind, and the share in the gallery."""
    c = scan_catalog(spark, catalog_dir)

    def cover(scratch: Scratch) -> DataFrame:
        images = materialize(img.listed_images(c.digital_content, c.content_meta, c.meta_values), scratch.path("images"))
        return img.rendition_coverage(c.content_links, images, docs.image_renditions(c, scratch))

    return written(spark, "image-coverage", cover)


def product_downloads(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's data sheets, user manuals and quick start guides."""
    c = scan_catalog(spark, catalog_dir)
    return downloads.product_downloads(c.digital_content, c.content_links)


def product_families(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Families of products that share pictures, so that a shop lists variants together."""
    c = scan_catalog(spark, catalog_dir)
    return written(spark, "families", lambda scratch: families.product_families(
        docs.catalog_products(c), c.content_links, c.digital_content, scratch))


# ---------------------------------------------------------------- snippets


def linked_content(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stored snippets attached to the products that link to them."""
    c = scan_catalog(spark, catalog_dir)
    return snip.linked_content(c.content_store, c.content_links)


def xml_text_lines(spark: SparkSession, catalog_dir: str, path: str = LIST_ITEM_TEXT) -> DataFrame:
    """Lines of ``path`` in every stored snippet, with positions."""
    return snip.xml_text_lines(scan_catalog(spark, catalog_dir).content_store, path)


def xml_feature_pairs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Feature names paired with texts by position in each features snippet."""
    return snip.xml_feature_pairs(scan_catalog(spark, catalog_dir).content_store)


def _snippet_inputs(spark: SparkSession, catalog_dir: str):
    c = scan_catalog(spark, catalog_dir)
    return c.content_store, snip.link_counts(c.content_links)


def marketing_text(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's marketing text lines."""
    return snip.marketing_text(*_snippet_inputs(spark, catalog_dir))


def key_selling_points(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's key selling points."""
    return snip.key_selling_points(*_snippet_inputs(spark, catalog_dir))


def box_contents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's what's-in-the-box lines."""
    return snip.box_contents(*_snippet_inputs(spark, catalog_dir))


def product_features(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each product's feature items."""
    return snip.product_features(*_snippet_inputs(spark, catalog_dir))


def feature_block(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Feature items under the fixed 'Product Features' heading."""
    return snip.feature_block(product_features(spark, catalog_dir))


def marketing_feature_block(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Marketing lines and feature items combined, as the document shows them."""
    store, counts = _snippet_inputs(spark, catalog_dir)
    return snip.marketing_feature_block(
        snip.marketing_text(store, counts), snip.product_features(store, counts)
    )


# ---------------------------------------------------------------- documents


def catalog_document_table(
    catalog: Catalog, scratch: Scratch, products: DataFrame | None = None
) -> tuple[DataFrame, docs.Sections]:
    """The typed document table of ``catalog`` (all its products, or ``products``) and its sections."""
    sections = docs.build_sections(catalog, scratch)
    if products is None:
        products = docs.catalog_products(catalog)
    return docs.document_table(products, sections), sections


# Parts of a document table that can be refreshed. With more of them a small refresh writes less;
# each should still fill a file.
DOCUMENT_BUCKETS = 32


def build_documents_to(catalog: Catalog, out_dir: str, escape: bool = False) -> DataFrame:
    """Build every product document of ``catalog`` and write them as JSON lines to ``out_dir``."""
    with Scratch(catalog.spark, "documents") as scratch:
        table, _ = catalog_document_table(catalog, scratch)
        if escape:
            table = docs.escape_snippet_text(table)
        export_documents(docs.render_documents(table), out_dir)
    return read_documents(catalog.spark, out_dir)


def build_refreshable_documents(catalog: Catalog, documents_path: str, table_path: str, buckets: int = DOCUMENT_BUCKETS) -> DataFrame:
    """Build every product document of ``catalog`` so that later changes can be refreshed.

    The typed document table goes to ``table_path``, and the documents rendered from it to
    ``documents_path``, both as the first version of ``buckets`` parts.
    """
    spark, every = catalog.spark, list(range(buckets))
    with Scratch(spark, "documents") as scratch:
        write_table_version(catalog_document_table(catalog, scratch)[0], table_path, buckets, every)
    table = read_table_version(spark, table_path, DOCUMENT_TABLE_SCHEMA)
    write_table_version(docs.render_documents(table), documents_path, buckets, every)
    return read_table_version(spark, documents_path, DOCUMENTS_SCHEMA)


def build_product_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The JSON document of every product of the catalog, written as JSON lines."""
    return build_documents_to(scan_catalog(spark, catalog_dir), run_dir(spark, "documents"))


def legacy_escaped_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Documents whose snippet lines keep XML escapes, as legacy consumers expect."""
    out = run_dir(spark, "legacy-documents")
    return build_documents_to(scan_catalog(spark, catalog_dir), out, escape=True)


def documents_for_ids(catalog: Catalog, ids: DataFrame | list[str]) -> DataFrame:
    """Documents for the requested ids (a list, or a column ``prodid``), unknown ids included.

    Every input is first restricted to the requested products, so the work is that of
    the requested products only; an id the catalog does not know gets the seven-key
    document with empty sections.
    """
    spark = catalog.spark
    if isinstance(ids, DataFrame):
        wanted = ids.select("prodid").where(F.col("prodid").isNotNull()).distinct()
    else:
        ids = sorted({i for i in ids if i is not None})
        wanted = spark.createDataFrame([(i,) for i in ids], "prodid string")

    def build(scratch: Scratch) -> DataFrame:
        restricted = catalog.for_products(ids, scratch)
        return docs.render_documents(catalog_document_table(restricted, scratch, wanted)[0])

    return written(spark, "requested-documents", build)


def product_documents_for_ids(spark: SparkSession, catalog_dir: str, ids: list[str]) -> DataFrame:
    """Documents for a list of product ids."""
    return documents_for_ids(scan_catalog(spark, catalog_dir), ids)


DOCUMENTS_SCHEMA = "prodid string, document string"
DOCUMENT_TABLE_SCHEMA = (
    "prodid string, images array<struct<full:string,w:int,h:int,s200:string,p75:string>>, "
    "standard_image struct<full:string,w:int,h:int,s200:string,p75:string>, "
    "mkt_lines array<string>, box_lines array<string>, "
    "features array<struct<name:string,lines:string>>, has_description boolean, "
    "description string, main_items array<struct<name:string,lines:string>>, "
    "ext_blocks array<struct<head:string,items:array<struct<name:string,lines:string>>>>"
)


def product_document_table(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every product document as typed nested columns, written as Parquet."""
    out = run_dir(spark, "document-table")
    with Scratch(spark, "document-table") as scratch:
        write_table(catalog_document_table(scan_catalog(spark, catalog_dir), scratch)[0], out)
    return spark.read.schema(DOCUMENT_TABLE_SCHEMA).parquet(out)


# Folders of the search index. With more of them a search reads less; each should still fill a file.
INDEX_BUCKETS = 32


def build_search_index(catalog: Catalog, path: str, buckets: int = INDEX_BUCKETS) -> None:
    """Write an index of the words of all product documents to ``path``."""
    with Scratch(catalog.content_links.sparkSession, "search-index") as scratch:
        search_index.write_index(search_index.term_counts(docs.document_texts(catalog)), path, scratch, buckets)


def product_search_index(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How often each word stands in each product's document, from a search index built anew."""
    path = run_dir(spark, "search-index")
    build_search_index(scan_catalog(spark, catalog_dir), path)
    return search_index.read_index(spark, path)


def document_section_coverage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per product: entries in each section and whether a description exists."""
    catalog = scan_catalog(spark, catalog_dir)
    return written(spark, "section-coverage", lambda scratch: docs.section_coverage(
        docs.catalog_products(catalog), docs.build_sections(catalog, scratch, snip.SNIPPET_MEDIA_TYPES)))


# ---------------------------------------------------------------- content import


def content_import_manifest(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """The distinct snippet files the import must read, with their expected paths."""
    return import_manifest(scan_catalog(spark, catalog_dir).digital_content, root)


def ingest_content_files(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Each manifest row with its downloaded file, or 'missing' / 'empty'."""
    c = scan_catalog(spark, catalog_dir)
    return ingest_files(import_manifest(c.digital_content, root), c.content_files)


def validate_content_xml(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every downloaded file classified as ok, empty, encoding or malformed."""
    return validate_files(scan_catalog(spark, catalog_dir).content_files)


def stray_content_files(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Downloaded files that no manifest row expects."""
    c = scan_catalog(spark, catalog_dir)
    return stray_files(import_manifest(c.digital_content, root), c.content_files)


def _checked(catalog: Catalog, root: str, stored: DataFrame | None = None, opening: Scratch | None = None) -> DataFrame:
    """The checked manifest, without content ids in ``stored``, whose files are not checked.

    The files come from the catalog's listing or, with ``opening``, from their places under
    ``root``. The manifest is then written to that scratch folder, because it is read three times.
    """
    manifest = import_manifest(catalog.digital_content, root)
    if stored is not None:
        manifest = imp.not_stored(manifest, stored)
    if opening:
        manifest = materialize(manifest, opening.path("manifest"))
        return imp.check_manifest(manifest, open_files(manifest, root))
    files = catalog.content_files
    if stored is not None:
        files = files.join(manifest.select("path"), "path", "left_semi")
    return imp.check_manifest(manifest, files)


def content_import_rejects(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Every manifest row an append cannot load, with the reason."""
    c = scan_catalog(spark, catalog_dir)
    return imp.import_rejects(_checked(c, root, c.content_store))


def content_import_summary(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Per media type: listed, stored, valid and rejected snippets."""
    c = scan_catalog(spark, catalog_dir)
    return imp.import_summary(_checked(c, root), c.content_store)


def changed_content_products(spark: SparkSession, catalog_dir: str, root: str = CONNECTOR_ROOT) -> DataFrame:
    """Products whose documents a reload would change, with the number of changed ids."""
    c = scan_catalog(spark, catalog_dir)
    changed = imp.changed_content(_checked(c, root), c.content_store)
    return imp.changed_content_products(changed, c.content_links)


def seed_content_table(catalog: Catalog, folder: str) -> str:
    """A content table folder initialised with the catalog's stored snippets."""
    path = f"{folder}/content"
    imp.write_content_table(catalog.content_store, path)
    return path


def import_content(catalog: Catalog, table_path: str, quarantine_path: str,
                   root: str = CONNECTOR_ROOT, strict: bool = False, opened: bool = False) -> DataFrame:
    """Append new valid snippet files to the content table at ``table_path``.

    The files come from the catalog's listing or, if ``opened``, from the download folders under
    ``root``. Only those of content ids not yet in the table are read. Their checks run once and are
    written, rejects are quarantined with their reason, and valid rows are appended. With
    ``strict``, any rejected file (other than a duplicate) fails the import before the
    table or the quarantine changes.
    """
    spark = catalog.spark
    current = imp.read_content_table(spark, table_path)
    with Scratch(spark, "content-import") as scratch:
        checked = materialize(_checked(catalog, root, current, scratch if opened else None), scratch.path("checked"))
        rejects = imp.import_rejects(checked)
        if strict:
            failing = rejects.where(F.col("reason") != imp.DUPLICATE).count()
            if failing:
                raise imp.ImportRejected(failing)
        imp.write_rejects(rejects, f"{quarantine_path}/rejects")
        imp.append_content(spark, checked, table_path)
    return imp.read_content_table(spark, table_path)


def import_download_folder(catalog: Catalog, root: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Append new valid snippet files from the download folders under ``root``.

    As :func:`import_content`, but the executors open the listed files themselves (see
    :func:`~sheetsmith.sources.content_files.open_files`), and no others.
    """
    return import_content(catalog, table_path, quarantine_path, qualified(catalog.spark, root), opened=True)


def reload_content(catalog: Catalog, table_path: str, out_path: str, quarantine_path: str,
                   root: str = CONNECTOR_ROOT) -> DataFrame:
    """Upsert valid snippet files into the content table; write the result to ``out_path``.

    ``out_path`` must not exist yet: the merged table is a new version beside the current
    one, which stays untouched. Re-running with the same inputs into a new folder gives
    the same table.
    """
    spark = catalog.spark
    current = imp.read_content_table(spark, table_path)
    with Scratch(spark, "content-reload") as scratch:
        checked = materialize(_checked(catalog, root), scratch.path("checked"))
        imp.write_rejects(checked.where(F.col("reason").isNotNull()).select(*imp.REJECT_COLUMNS),
                          f"{quarantine_path}/rejects")
        imp.write_content_table(imp.reloaded_content(checked, current), out_path)
    return imp.read_content_table(spark, out_path)


def import_digital_content(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The content table after appending the new valid snippet files."""
    catalog = scan_catalog(spark, catalog_dir)
    folder = run_dir(spark, "content-import")
    table = seed_content_table(catalog, folder)
    return import_content(catalog, table, f"{folder}/quarantine")


def import_digital_content_strict(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The content table after a strict import: unchanged when any listed file is rejected.

    The number of rejected files is then logged as an error.
    """
    catalog = scan_catalog(spark, catalog_dir)
    folder = run_dir(spark, "content-import-strict")
    table = seed_content_table(catalog, folder)
    try:
        return import_content(catalog, table, f"{folder}/quarantine", strict=True)
    except imp.ImportRejected as rejected:
        log.error("Strict import failed: %s", rejected)
        return imp.read_content_table(spark, table)


def reload_digital_content(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The content table after upserting every valid snippet file."""
    catalog = scan_catalog(spark, catalog_dir)
    folder = run_dir(spark, "content-reload")
    table = seed_content_table(catalog, folder)
    return reload_content(catalog, table, f"{folder}/reloaded", f"{folder}/quarantine")


def _replace_products(table: DataFrame, products: DataFrame, documents_path: str, table_path: str, buckets: int, scratch: Scratch) -> None:
    """Put the rows of ``table`` in place of all rows of ``products``, in the typed table and the documents.

    Only the buckets of these products are read, and get a new version. Other products in them
    keep their documents as written. The typed table comes last, so after a stop in between the
    next run does it all again.
    """
    spark = table.sparkSession
    touched = touched_buckets(products, buckets)
    if not touched:
        return
    rebuilt = materialize(table, scratch.path("rebuilt"))
    kept = read_table_version(spark, documents_path, DOCUMENTS_SCHEMA, touched).join(products, "prodid", "left_anti")
    write_table_version(kept.unionByName(docs.render_documents(rebuilt)), documents_path, buckets, touched)
    stored = read_table_version(spark, table_path, DOCUMENT_TABLE_SCHEMA, touched).join(products, "prodid", "left_anti")
    write_table_version(stored.unionByName(rebuilt), table_path, buckets, touched)


def refresh_documents(catalog: Catalog, documents_path: str, table_path: str, content_path: str,
                      folder: str, root: str = CONNECTOR_ROOT, buckets: int = DOCUMENT_BUCKETS) -> DataFrame:
    """Reload the content table and rebuild the documents that it changes.

    ``documents_path`` and ``table_path`` are what :func:`build_refreshable_documents` wrote, with
    as many ``buckets``, from the content table at ``content_path``. The reloaded content table
    is written to ``<folder>/content``. A product is affected when it links a content id whose row
    the reload changed (text or media type). For those products only the snippet columns are
    rebuilt. Buckets without an affected product are neither read nor written, and the others get
    a new version in the same folders.
    """
    spark = catalog.spark
    before = imp.read_content_table(spark, content_path)
    after = reload_content(catalog, content_path, f"{folder}/content", f"{folder}/quarantine", root)
    with Scratch(spark, "document-refresh") as scratch:
        changed = materialize(imp.content_differences(before, after), scratch.path("changed"))
        affected = materialize(
            catalog.content_links.join(changed, "contentguid", "left_semi")
            .select("prodid").where(F.col("prodid").isNotNull()).distinct(),
            scratch.path("affected"),
        )
        stored = read_table_version(spark, table_path, DOCUMENT_TABLE_SCHEMA)
        rebuilt = docs.refresh_snippet_columns(stored, catalog.replace(content_store=after), affected, scratch)
        _replace_products(rebuilt, affected, documents_path, table_path, buckets, scratch)
    return read_table_version(spark, documents_path, DOCUMENTS_SCHEMA)


def _start_from_stored_content(spark: SparkSession, catalog_dir: str) -> tuple[Catalog, str]:
    """Documents built from the stored snippets, in a new folder, before any reload."""
    catalog = scan_catalog(spark, catalog_dir)
    folder = run_dir(spark, "document-refresh")
    content = seed_content_table(catalog, folder)
    start = catalog.replace(content_store=imp.read_content_table(spark, content))
    build_refreshable_documents(start, f"{folder}/documents", f"{folder}/table")
    return catalog, folder


def refresh_changed_documents(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The documents after a content reload, with only affected ones rebuilt."""
    catalog, folder = _start_from_stored_content(spark, catalog_dir)
    return refresh_documents(catalog, f"{folder}/documents", f"{folder}/table", f"{folder}/content", f"{folder}/reload")


def document_changes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Products whose published document a content reload changes, added or removes."""
    catalog, folder = _start_from_stored_content(spark, catalog_dir)

    before = read_table_version(spark, f"{folder}/documents", DOCUMENTS_SCHEMA)  # stays as it is when a new version comes
    after = refresh_documents(catalog, f"{folder}/documents", f"{folder}/table", f"{folder}/content", f"{folder}/reload")
    return docs.document_changes(before, after)


def refresh_after_delivery(before: Catalog, after: Catalog, documents_path: str, table_path: str,
                           buckets: int = DOCUMENT_BUCKETS) -> DataFrame:
    """Update product documents from the catalog ``before`` a delivery to the one ``after`` it.

    ``documents_path`` and ``table_path`` are what :func:`build_refreshable_documents` wrote for
    ``before``, with as many ``buckets``. Only products that a changed row of any table affects are
    built anew; products that are gone lose their document, and all others keep theirs as written.
    """
    spark = after.spark
    with Scratch(spark, "delivery") as scratch:
        affected = materialize(delivery.affected_products(before, after), scratch.path("affected"))
        present = materialize(docs.catalog_products(after).join(affected, "prodid", "left_semi"), scratch.path("present"))
        table, _ = catalog_document_table(after.for_products(present, scratch), scratch, present)
        _replace_products(table, affected, documents_path, table_path, buckets, scratch)
    return read_table_version(spark, documents_path, DOCUMENTS_SCHEMA)


# ---------------------------------------------------------------- catalog quality


def catalog_dangling_references(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ids that reference nothing, per source column, with the rows holding them."""
    return quality.dangling_references(scan_catalog(spark, catalog_dir))


def shared_content_usage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Content ids shared by several products: distinct products and link rows."""
    return quality.shared_content_usage(scan_catalog(spark, catalog_dir).content_links)


def unlinked_content(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Stored snippets that no product links to."""
    c = scan_catalog(spark, catalog_dir)
    return quality.unlinked_content(c.content_store, c.content_links)


# ---------------------------------------------------------------- JSON fragments


def json_members(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every top-level member of the events' JSON object fragments."""
    return fragments.json_members(scan_catalog(spark, catalog_dir).events)


def merge_fragment_tables(*tables: DataFrame, out_path: str, quarantine_path: str) -> DataFrame:
    """Merge the JSON fragments of each user into one object and write the result to ``out_path``.

    ``tables`` are event tables, an earlier one's fragments first. Fragments that are not JSON
    objects are added to ``<quarantine_path>/rejects`` with their user and event. Every fragment
    is parsed once.
    """
    spark = tables[0].sparkSession
    with Scratch(spark, "fragments") as scratch:
        checked = materialize(fragments.checked_fragments(*tables), scratch.path("checked"))
        imp.write_rejects(fragments.fragment_rejects(checked), f"{quarantine_path}/rejects")
        return materialize(fragments.merge_fragments(checked), out_path)


def merge_json_fragments(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each user's JSON fragments merged into one object; non-objects quarantined."""
    folder = run_dir(spark, "fragment-merge")
    return merge_fragment_tables(scan_catalog(spark, catalog_dir).events, out_path=f"{folder}/merged", quarantine_path=f"{folder}/quarantine")


def vocabulary_conflicts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Vocabulary ids that hold several texts and so multiply the lines using them."""
    return quality.vocabulary_conflicts(scan_catalog(spark, catalog_dir))


def repeated_catalog_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per listing and specification table: repeated rows and their extra copies."""
    return quality.repeated_catalog_rows(scan_catalog(spark, catalog_dir))


def section_text_variants(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Extended vocabulary texts that differ only by case or surrounding spaces."""
    return quality.section_text_variants(scan_catalog(spark, catalog_dir).ext_vocab)
