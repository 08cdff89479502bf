SELECT *, 'N' || trim(n_number, ' ') AS tailnum FROM registry
