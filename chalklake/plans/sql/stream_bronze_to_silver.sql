-- Silver once all of Bronze has arrived.
SELECT * FROM ${silver}
