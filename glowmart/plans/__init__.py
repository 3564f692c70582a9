"""Composed jobs, from stored pages to dashboard cards.

* ``extract`` - categories, product cards, prices and review cards from stored pages.
* ``bronze`` - loads into the raw tables, load outcomes, review history.
* ``silver`` - cleaning rules applied to whole tables.
* ``gold`` - star schema and the review mart.
* ``reports`` - dashboard cards, summaries and trends.
* ``cleanup`` - cascading deletes along declared references.
* ``daily`` - the dashboard refresh and the daily end-to-end run.
"""
