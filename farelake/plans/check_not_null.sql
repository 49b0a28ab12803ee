-- Green trips without a vendor.
SELECT * FROM green_tripdata WHERE VendorID IS NULL
