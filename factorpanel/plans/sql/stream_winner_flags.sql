-- Once all closes have arrived, the streamed labels are those of the batch job.
SELECT * FROM ${price_labels}
