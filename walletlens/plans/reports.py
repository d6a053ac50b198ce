"""Jobs that process the annual report library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletlens.functions.frames import aggregate, add_columns, select_exprs, union_all
from walletlens.operators import figure_reading, report_files, report_pages, statements
from walletlens.session import materialize, spool, run_concurrently
from walletlens.sources import pdf_files
from walletlens.sources.inputs import Inputs, Source
from walletlens.sources.store import Store

CURRENT_EXCERPTS_TABLE = "excerpts/current"
YEARLY_EXCERPTS_TABLE = "excerpts/yearly"
UNMAPPED_FOLDERS_TABLE = "excerpts/unmapped_folders"
FIGURE_REVIEW_TABLE = "financials/figure_review"

# The input table whose pages contain financial statements.
FILING_PAGES_INPUT = "filing_pages"


def _select_reports(inputs: Inputs) -> DataFrame:
    return report_files.select_reports(
        inputs["report_pages"], inputs["company_registry"]
    )


def _get_yearly_folders(inputs: Inputs) -> DataFrame:
    return report_files.canonicalize_folders(
        _select_reports(inputs), inputs["company_registry"]
    )


def _publish_excerpts(
    store: Store, table: str, excerpts: DataFrame, text_files: bool
) -> DataFrame:
    """Write the excerpts and an audit table without the text columns; optionally export one text file per excerpt."""
    stored = store.replace(table, excerpts)
    store.replace(f"{table}_audit", stored.drop("excerpt", "excerpt_body"))
    if text_files:
        store.export_texts(
            f"{table}_files",
            select_exprs(stored, "excerpt_file", "excerpt"),
            by="excerpt_file",
        )
    return stored


def publish_yearly_excerpts(
    inputs: Inputs, store: Store, text_files: bool = False
) -> DataFrame:
    """Write the yearly excerpts, their audit table and the folders that do not map to a known company."""
    folders = spool(_get_yearly_folders(inputs))
    unmapped = select_exprs(
        folders.filter("canonical IS NULL"), "target_year", "folder", "chosen_file"
    )
    excerpts, _ = run_concurrently(
        store.spark,
        lambda: _publish_excerpts(
            store,
            YEARLY_EXCERPTS_TABLE,
            report_pages.build_yearly_excerpts(folders, inputs["report_pages"]),
            text_files,
        ),
        lambda: store.replace(
            UNMAPPED_FOLDERS_TABLE, unmapped, counts={"folders": "count(*)"}
        ),
    )
    return excerpts


def list_report_files(spark: SparkSession, library: str) -> DataFrame:
    """Classify the PDFs under the ``library`` directory by file name, to identify which are worth parsing."""
    return report_files.classify_report_files(pdf_files.list_pdf_files(spark, library))


def report_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Build a catalog of the report library, classifying each PDF by its file name."""
    return report_files.build_report_catalog(Inputs(spark, source)["report_pages"])


def report_selection(spark: SparkSession, source: Source) -> DataFrame:
    """Select the best source document in each company folder."""
    return _select_reports(Inputs(spark, source))


def page_topics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pages that contain both a financial marker and a topic phrase, tagged with their topics."""
    return report_pages.tag_pages(Inputs(spark, source)["report_pages"])


def narrowed_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Filter each document to its matching and adjacent pages, falling back to all pages if too few remain."""
    return report_pages.filter_relevant_pages(Inputs(spark, source)["report_pages"])


def current_report_extraction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Write an excerpt of each company's best current report, and an audit table of the selection.

    Excerpts are stored in a table that ``find_excerpt`` queries by name. ``text_files`` also exports each to a file.
    """
    inputs = Inputs(spark, source)
    excerpts = report_pages.build_current_excerpts(
        spool(_select_reports(inputs)), inputs["report_pages"]
    )
    return _publish_excerpts(
        Store(spark, output), CURRENT_EXCERPTS_TABLE, excerpts, text_files
    )


def yearly_report_extraction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Write an excerpt per company and report year, falling back to the full document if too few pages match."""
    return publish_yearly_excerpts(
        Inputs(spark, source), Store(spark, output), text_files
    ).drop("excerpt")


def find_excerpt(spark: SparkSession, output: str, excerpt_file: str) -> DataFrame:
    """Look up the text of a stored current or yearly excerpt by file name."""
    store = Store(spark, output)
    schema = {"excerpt_file": "string", "excerpt": "string"}
    excerpts = store.read_or_empty(CURRENT_EXCERPTS_TABLE, schema).union(
        store.read_or_empty(YEARLY_EXCERPTS_TABLE, schema)
    )
    return excerpts.filter(col("excerpt_file") == excerpt_file)


def statement_lines(
    spark: SparkSession, source: Source, library: str = FILING_PAGES_INPUT
) -> DataFrame:
    """Parse the library's consolidated statements into line items: caption, year, currency and amount in millions."""
    return statements.extract_line_items(Inputs(spark, source)[library]).drop(
        *statements.PAGE_CONTEXT_COLUMNS
    )


def read_figures_from_excerpts(
    spark: SparkSession,
    source: Source,
    library: str = FILING_PAGES_INPUT,
    skip_restatements: bool = False,
) -> DataFrame:
    """Extract figures, currency and year end, with page references, from the excerpt of each selected report.

    With ``skip_restatements``, rounded reviews and translations into other currencies are ignored.
    """
    inputs = Inputs(spark, source)
    pages = inputs[library]
    registry = inputs["company_registry"]
    selected_reports = spool(report_files.select_reports(pages, registry))
    current = add_columns(
        selected_reports.filter("target_year IS NULL"), canonical="lower(folder)"
    )
    folders = union_all(
        [current, report_files.canonicalize_folders(selected_reports, registry)]
    ).filter("canonical IS NOT NULL")
    documents = spool(folders.select("doc_path", "target_year", "canonical"))
    return figure_reading.extract_excerpt_figures(documents, pages, skip_restatements)


def reconcile_read_figures(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    library: str = FILING_PAGES_INPUT,
) -> DataFrame:
    """Reconcile figures extracted from the yearly reports with the entered records, and write those needing review."""
    store = Store(spark, output)
    records = Inputs(spark, source).optional("figure_records")
    reconciled = materialize(
        figure_reading.reconcile(
            read_figures_from_excerpts(spark, source, library), records
        )
    )
    sections = {
        "Figures by status": aggregate(
            reconciled, ["figure", "status"], figures="count(*)"
        )
    }
    run_concurrently(
        spark,
        lambda: store.replace(
            FIGURE_REVIEW_TABLE,
            reconciled.filter("status NOT IN ('agrees', 'undisclosed')"),
        ),
        lambda: store.write_report(
            "reports/figure_reconciliation",
            "Read figures against the records",
            sections,
        ),
    )
    return reconciled.drop("page_ref")


def extraction_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the yearly reports that are unmapped, not yet extracted, or differ from the figures' source document."""
    inputs = Inputs(spark, source)
    return report_files.extraction_backlog(
        _get_yearly_folders(inputs), inputs.optional("figure_records")
    )
