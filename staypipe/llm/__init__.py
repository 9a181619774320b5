"""Operators that turn web pages and documents into training data for language models.

Documents are rows with ``doc_id`` (an integer) and ``text``; pages have ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise:

- null text or html is treated as empty, and text is never truncated;
- every input row produces a result, including duplicate rows and rows with a null id;
- an empty input returns an empty result with the usual schema;
- extra input columns are allowed. If they are passed through, a result column replaces any with the same name.

Nothing else in the library depends on this package.
"""
