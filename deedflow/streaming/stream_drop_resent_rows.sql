SELECT DISTINCT * FROM house_batches
