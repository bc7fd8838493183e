-- needs: segmentation
-- The labelled snapshot of the run date, exactly once.
SELECT * FROM segmentation
