"""sheetsmith: product-content documents built as Spark jobs.

The package turns a normalised product-content catalog (content listings, product links,
image metadata as entity-attribute-value rows, vocabularies, specifications and XML
snippets) into one nested JSON document per product, for the whole catalog in one
distributed run. It also imports downloaded XML snippet files into the content table,
in batch or as a stream, and reports on catalog quality.

Layout:

* ``sources``   -- reading the catalog tables and snippet files, writing outputs.
* ``functions`` -- column-level helpers (integer text, ordered arrays, XML text, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks (images, snippets, specs, ...).
* ``plans``     -- the document build and the content import, composed from operators.
* ``streaming`` -- the continuous content import.
* ``jobs``      -- one runnable job per report or build, taking a catalog folder.
"""

__all__ = ["jobs", "session"]
